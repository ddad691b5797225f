-- Report rows of the selected groups, compared exactly.
SELECT * FROM (${report}) r WHERE r."group" IN (${groups})
