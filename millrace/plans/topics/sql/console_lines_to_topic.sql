-- Every column but log_partition and log_offset, which the producer assigns.
SELECT line_id, left(line_text, strpos(line_text, ',') - 1) AS record_key,
    substr(line_text, strpos(line_text, ',') + 1) AS record_value
FROM console_lines
WHERE contains(line_text, ',')
