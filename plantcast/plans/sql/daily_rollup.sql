-- The wide sheet summed to one row per day (null and NaN as 0), with the day's OEE.
WITH rollup AS (
    SELECT CAST(event_time AS DATE) AS day,
        coalesce(sum(CASE WHEN isnan(serial_production) THEN NULL ELSE serial_production END), 0) AS serial_production,
        coalesce(sum(CASE WHEN isnan(program_running) THEN NULL ELSE program_running END), 0) AS program_running,
        coalesce(sum(CASE WHEN isnan(warm_up) THEN NULL ELSE warm_up END), 0) AS warm_up,
        coalesce(sum(CASE WHEN isnan(program_tryout) THEN NULL ELSE program_tryout END), 0) AS program_tryout,
        coalesce(sum(CASE WHEN isnan(manual_mode) THEN NULL ELSE manual_mode END), 0) AS manual_mode,
        coalesce(sum(CASE WHEN isnan(powered_on) THEN NULL ELSE powered_on END), 0) AS powered_on,
        coalesce(sum(CASE WHEN isnan(setup) THEN NULL ELSE setup END), 0) AS setup,
        coalesce(sum(CASE WHEN isnan(quality_check) THEN NULL ELSE quality_check END), 0) AS quality_check,
        coalesce(sum(CASE WHEN isnan(scheduled_break) THEN NULL ELSE scheduled_break END), 0) AS scheduled_break,
        coalesce(sum(CASE WHEN isnan(cleaning) THEN NULL ELSE cleaning END), 0) AS cleaning,
        coalesce(sum(CASE WHEN isnan(service) THEN NULL ELSE service END), 0) AS service,
        coalesce(sum(CASE WHEN isnan(no_workpiece) THEN NULL ELSE no_workpiece END), 0) AS no_workpiece,
        coalesce(sum(CASE WHEN isnan(no_program) THEN NULL ELSE no_program END), 0) AS no_program,
        coalesce(sum(CASE WHEN isnan(no_tool) THEN NULL ELSE no_tool END), 0) AS no_tool,
        coalesce(sum(CASE WHEN isnan(no_drawing) THEN NULL ELSE no_drawing END), 0) AS no_drawing,
        coalesce(sum(CASE WHEN isnan(repair) THEN NULL ELSE repair END), 0) AS repair,
        coalesce(sum(CASE WHEN isnan(breakdown) THEN NULL ELSE breakdown END), 0) AS breakdown,
        coalesce(sum(CASE WHEN isnan(emergency_stop) THEN NULL ELSE emergency_stop END), 0) AS emergency_stop,
        coalesce(sum(CASE WHEN isnan(powered_off) THEN NULL ELSE powered_off END), 0) AS powered_off,
        coalesce(sum(CASE WHEN isnan(performance) THEN NULL ELSE performance END), 0) AS performance,
        coalesce(sum(CASE WHEN isnan(availability) THEN NULL ELSE availability END), 0) AS availability,
        coalesce(sum(CASE WHEN isnan(coolant_low) THEN NULL ELSE coolant_low END), 0) AS coolant_low,
        coalesce(sum(CASE WHEN isnan(operator_absent) THEN NULL ELSE operator_absent END), 0) AS operator_absent,
        count(*) AS n
    FROM state_sheet GROUP BY 1
),
daily AS (
    SELECT *,
        serial_production + program_running AS pr,
        serial_production + program_running + warm_up + program_tryout + manual_mode + powered_on AS op,
        serial_production + program_running + warm_up + program_tryout + manual_mode + powered_on
          + setup + quality_check + scheduled_break + cleaning + service + no_workpiece + no_program
          + no_tool + no_drawing + repair + breakdown + emergency_stop AS pl
    FROM rollup
),
d AS (
    SELECT day, serial_production, program_running, warm_up, program_tryout, manual_mode, powered_on, setup, quality_check, scheduled_break, cleaning, service, no_workpiece, no_program, no_tool, no_drawing, repair, breakdown, emergency_stop, powered_off, performance, availability, coolant_low, operator_absent,
        CASE WHEN op = 0 OR pl = 0 THEN NULL ELSE (op / pl) * (pr / op) * 0.95 END AS oee
    FROM daily
)
SELECT * FROM d
