-- A trailing report tagged with the instant it was taken for.
SELECT *, ${as_of} AS snapshot_at FROM (${report})
