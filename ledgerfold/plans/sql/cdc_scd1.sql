SELECT user_id, valid_from AS ts, event_id, event_type, value FROM {{cdc_scd2}} WHERE is_active
