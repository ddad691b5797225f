-- Groups present in a report as label-value pairs.
SELECT DISTINCT r."group" AS label, r."group" AS value FROM (${report}) r
