-- uses: known_entities, landed_records
SELECT source, entity, count(record) AS row_count,
       ifnull(sum(len(list_filter(json_type(record, '$.*'), lambda kind: kind = 'NULL'))), 0)::BIGINT AS null_cells
FROM known_entities LEFT JOIN landed_records USING (entity)
GROUP BY ALL
