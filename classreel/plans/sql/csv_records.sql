-- Every record of every export file as a list of values, beside its file's header.
WITH dialects AS (
    SELECT *,
           if(dataset IN ('talks', 'talk_details'), '""', '\"') AS inner_quote,
           if(dataset IN ('talks', 'talk_details'), '"(?:[^"]|"")*"', '"(?:\\"|[^"])*"') AS quoted
    FROM export_files
),
split AS (
    SELECT *, '(?:' || quoted || '|[^,\r\n]*)' AS field,
           list_filter(
               regexp_extract_all(csv_text, if(dataset = 'talk_details', field || '(?:,' || field || ')*', '[^\r\n]+')),
               lambda line: line <> '') AS lines
    FROM dialects
),
parsed AS (
    SELECT dataset,
           [[nullif(if(value LIKE '"%"', replace(value[2:-2], inner_quote, '"'), value), '')
             FOR value IN regexp_extract_all(line || ',', '(' || field || '),', 1)]
            FOR line IN lines] AS records
    FROM split
)
SELECT dataset, records[1] AS header, unnest(records[2:]) AS record FROM parsed
