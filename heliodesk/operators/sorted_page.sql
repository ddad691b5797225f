-- One page of a report after filters and a sort: rows ${offset}+1 to ${offset}+${limit}.
SELECT * FROM (${report}) r
WHERE ${condition}
ORDER BY ${order_by}
LIMIT ${limit} OFFSET ${offset}
