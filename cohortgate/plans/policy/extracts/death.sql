-- Death, dated to the middle of its month and with the free-text cause blanked.
SELECT patno, month_to_date(deaddaten) AS deaddate, deadcaus, CAST(NULL AS STRING) AS deadcausoth,
       deadcausdetail, deaddisstat, othtxdeath, seccand
FROM deaths
