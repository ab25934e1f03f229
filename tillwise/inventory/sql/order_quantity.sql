list_transform(
    [round(reorder_level * (lead_time_days / 7 + 0.2) - stock_on_hand)::BIGINT],
    lambda need: CASE WHEN need < 0 THEN 0 ELSE need END
)[1]
