-- uses: assignment_request_validation
SELECT seq, class_id, prof_email, subject, video_id, date_text FROM assignment_request_validation WHERE status = 200
