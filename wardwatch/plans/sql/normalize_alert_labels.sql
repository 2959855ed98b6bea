SELECT row_id, upper(trim(COLUMNS('.*_alert$'), ' ')) AS '\0' FROM ward_monitoring
