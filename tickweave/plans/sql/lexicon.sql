-- The default word lists of the keyword score.
SELECT unnest(['gain', 'gains', 'rally', 'bull', 'surge', 'up', 'record', 'approve']) AS term, 1 AS polarity
UNION ALL
SELECT unnest(['loss', 'losses', 'bear', 'drop', 'down', 'crash', 'selloff', 'risk']), -1
