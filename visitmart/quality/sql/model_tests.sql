-- uses: tested_values
SELECT model, column_name, test, ifnull(sum(faults), 0)::BIGINT AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM tested_values
GROUP BY model, column_name, test
