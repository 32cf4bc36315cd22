-- The wide pesticide table melted to one row per input row and crop column, NULL cells kept.
SELECT state, compound, year, units, crop_raw, value_raw
FROM pesticide_rows
UNPIVOT INCLUDE NULLS (value_raw FOR crop_raw IN (corn, soybeans, wheat, cotton, vegetables_and_fruit, rice, orchards_and_grapes, alfalfa, pasture_and_hay, other_crops))
