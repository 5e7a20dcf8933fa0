-- Rows of the report of the quarter containing 2023-05-15.
SELECT report, kind, area FROM area_incidents WHERE report = '2q-2023'
