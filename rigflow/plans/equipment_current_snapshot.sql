-- Latest feed version of every keyed piece of equipment.
SELECT * FROM ({current_equipment_feed}) e
