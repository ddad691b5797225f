-- Report rows whose text column contains a substring and whose number column exceeds a value.
SELECT * FROM (${report}) r
WHERE contains(CAST(r.${text_column} AS VARCHAR), ${text}) AND r.${number_column} > ${number}
