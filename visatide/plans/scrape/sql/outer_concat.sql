SELECT table_id, row_idx, cells[list_position(names, 'Visa Stream')] AS visa_stream,
       cells[list_position(names, 'Occupation')] AS occupation, cells[list_position(names, 'State')] AS state,
       cells[list_position(names, 'Points')] AS points, cells[list_position(names, 'Places')] AS places
FROM ${headed_rows}
WHERE NOT is_header
