SELECT material, dc, inbound_week, inbound_qty_cases
FROM inbound_schedule
WHERE inbound_week - (SELECT min(inbound_week) FROM inbound_schedule) <= 27
