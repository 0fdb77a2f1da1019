"""DuckDB reference queries for testing the parsing of landed responses."""

# One row per download, with its raw header, normalized column names and parsed data records.
CSV_FILES_SQL = r"""
SELECT file_id, fetched_at, http_status, body, lines[1] AS header, lines[2:] AS records,
       [upper(replace(regexp_replace(h, '^\s+|\s+$', '', 'g'), ' ', '_')) FOR h IN lines[1]]
           AS names
FROM (
    SELECT *, [
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)]
        FOR line IN regexp_extract_all(
            regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM installation_files)
"""

LOADABLE_FILES_SQL = f"""
SELECT * FROM ({CSV_FILES_SQL}) WHERE http_status = 200 AND list_unique(names) = len(names)
"""

CSV_RECORDS_SQL = f"""
SELECT * FROM (SELECT file_id, names, unnest(records) AS fields FROM ({LOADABLE_FILES_SQL}))
WHERE len(fields) <= len(names)
"""

JSON_OBJECTS_SQL = """
SELECT page_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
FROM (
    SELECT *, json_extract(doc, '$[*]') AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM municipality_pages)
    WHERE http_status = 200 AND json_type(doc) = 'ARRAY')
WHERE len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
"""
