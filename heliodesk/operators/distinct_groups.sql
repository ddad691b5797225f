-- Groups present in a report.
SELECT DISTINCT r."group" FROM (${report}) r
