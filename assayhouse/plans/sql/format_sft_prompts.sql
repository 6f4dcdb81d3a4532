SELECT record_id, source_id, concat('### Question: ', question, chr(10), '### Answer: ', answer) AS prompt
FROM bronze_qa
