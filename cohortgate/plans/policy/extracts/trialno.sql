-- The link table, marked as an addition to earlier releases.
SELECT trialno, patno, TRUE AS v5_addition
FROM trial_links
