-- The six knockout rounds.
SELECT round_no::BIGINT AS round_no, round_name
FROM (VALUES
    (1, 'Round of 64'), (2, 'Round of 32'), (3, 'Sweet Sixteen'),
    (4, 'Elite Eight'), (5, 'National Semifinals'), (6, 'National Championship')
) AS known (round_no, round_name)
