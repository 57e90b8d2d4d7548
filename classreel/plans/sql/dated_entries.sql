-- The stored assignments with their date, where it is exactly a real yyyy-MM-dd date.
-- uses: assignment_entries
SELECT *, if(strftime(try_cast(date_text AS DATE), '%Y-%m-%d') = date_text, try_cast(date_text AS DATE), NULL)
              AS assigned_on
FROM assignment_entries
