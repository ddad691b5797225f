-- Every plant group as a label-value option.
SELECT name AS label, id AS value FROM sitegroup
