-- Aggregates for the summed activity of a group of bars.
coalesce(sum(volume), 0)::DECIMAL(25, 1) AS volume,
coalesce(sum(notional), 0)::DECIMAL(30, 1) AS notional,
coalesce(sum(numberoftrades), 0)::DECIMAL(25, 1) AS numberoftrades
