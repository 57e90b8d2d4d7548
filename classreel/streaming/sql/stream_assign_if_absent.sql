-- uses: new_assigned_talks
SELECT class_id, talk_id FROM new_assigned_talks
