"""Models and similarity search. Models that grow with the data are stored as tables and use joins to fit and score."""
