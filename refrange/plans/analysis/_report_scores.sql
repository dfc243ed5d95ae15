-- Select-list items: the percentile and band of a fraction.
round_even(fraction * 100, 0)::INT AS percentile,
['low', 'low/medium', 'medium', 'medium/high', 'high'][
    1 + (fraction >= 0.2)::INT + (fraction >= 0.4)::INT + (fraction >= 0.6)::INT + (fraction >= 0.8)::INT
] AS activity_level
