-- Randomisation, with the birth year in place of initials, birth date and health number.
SELECT patno, year(dob) AS yobf03, sexf03, racef03, trialnof03
FROM randomisations
