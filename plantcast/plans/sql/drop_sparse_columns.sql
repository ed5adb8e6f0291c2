-- Columns of the plant daily table kept by pruning (not mostly null, not mostly zero).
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
), profile AS (
    SELECT 'serial_production' AS column_name, 1 AS position, count(*) AS rows, count(*) FILTER (WHERE serial_production IS NULL) AS nulls, count(*) FILTER (WHERE serial_production = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'program_running' AS column_name, 2 AS position, count(*) AS rows, count(*) FILTER (WHERE program_running IS NULL) AS nulls, count(*) FILTER (WHERE program_running = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'warm_up' AS column_name, 3 AS position, count(*) AS rows, count(*) FILTER (WHERE warm_up IS NULL) AS nulls, count(*) FILTER (WHERE warm_up = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'program_tryout' AS column_name, 4 AS position, count(*) AS rows, count(*) FILTER (WHERE program_tryout IS NULL) AS nulls, count(*) FILTER (WHERE program_tryout = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'manual_mode' AS column_name, 5 AS position, count(*) AS rows, count(*) FILTER (WHERE manual_mode IS NULL) AS nulls, count(*) FILTER (WHERE manual_mode = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'powered_on' AS column_name, 6 AS position, count(*) AS rows, count(*) FILTER (WHERE powered_on IS NULL) AS nulls, count(*) FILTER (WHERE powered_on = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'setup' AS column_name, 7 AS position, count(*) AS rows, count(*) FILTER (WHERE setup IS NULL) AS nulls, count(*) FILTER (WHERE setup = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'quality_check' AS column_name, 8 AS position, count(*) AS rows, count(*) FILTER (WHERE quality_check IS NULL) AS nulls, count(*) FILTER (WHERE quality_check = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'scheduled_break' AS column_name, 9 AS position, count(*) AS rows, count(*) FILTER (WHERE scheduled_break IS NULL) AS nulls, count(*) FILTER (WHERE scheduled_break = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'cleaning' AS column_name, 10 AS position, count(*) AS rows, count(*) FILTER (WHERE cleaning IS NULL) AS nulls, count(*) FILTER (WHERE cleaning = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'service' AS column_name, 11 AS position, count(*) AS rows, count(*) FILTER (WHERE service IS NULL) AS nulls, count(*) FILTER (WHERE service = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'no_workpiece' AS column_name, 12 AS position, count(*) AS rows, count(*) FILTER (WHERE no_workpiece IS NULL) AS nulls, count(*) FILTER (WHERE no_workpiece = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'no_program' AS column_name, 13 AS position, count(*) AS rows, count(*) FILTER (WHERE no_program IS NULL) AS nulls, count(*) FILTER (WHERE no_program = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'no_tool' AS column_name, 14 AS position, count(*) AS rows, count(*) FILTER (WHERE no_tool IS NULL) AS nulls, count(*) FILTER (WHERE no_tool = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'no_drawing' AS column_name, 15 AS position, count(*) AS rows, count(*) FILTER (WHERE no_drawing IS NULL) AS nulls, count(*) FILTER (WHERE no_drawing = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'repair' AS column_name, 16 AS position, count(*) AS rows, count(*) FILTER (WHERE repair IS NULL) AS nulls, count(*) FILTER (WHERE repair = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'breakdown' AS column_name, 17 AS position, count(*) AS rows, count(*) FILTER (WHERE breakdown IS NULL) AS nulls, count(*) FILTER (WHERE breakdown = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'emergency_stop' AS column_name, 18 AS position, count(*) AS rows, count(*) FILTER (WHERE emergency_stop IS NULL) AS nulls, count(*) FILTER (WHERE emergency_stop = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'powered_off' AS column_name, 19 AS position, count(*) AS rows, count(*) FILTER (WHERE powered_off IS NULL) AS nulls, count(*) FILTER (WHERE powered_off = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'coolant_low' AS column_name, 20 AS position, count(*) AS rows, count(*) FILTER (WHERE coolant_low IS NULL) AS nulls, count(*) FILTER (WHERE coolant_low = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'operator_absent' AS column_name, 21 AS position, count(*) AS rows, count(*) FILTER (WHERE operator_absent IS NULL) AS nulls, count(*) FILTER (WHERE operator_absent = 0.0) AS zeros FROM d
    UNION ALL
    SELECT 'oee' AS column_name, 22 AS position, count(*) AS rows, count(*) FILTER (WHERE oee IS NULL) AS nulls, count(*) FILTER (WHERE oee = 0.0) AS zeros FROM d
)
SELECT column_name, CAST(position AS INTEGER) AS position,
    NOT (CAST(nulls AS DOUBLE) > CAST(rows AS DOUBLE) * 0.7 OR CAST(zeros AS DOUBLE) > CAST(rows AS DOUBLE) * 0.7) AS kept
FROM profile
