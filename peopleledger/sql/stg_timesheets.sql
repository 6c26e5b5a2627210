SELECT * FROM stg_timesheets
