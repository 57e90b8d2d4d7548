from classreel.cli import main

main()
