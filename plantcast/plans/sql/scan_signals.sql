-- The wide sheet with NaN cells as NULL, columns in catalog order.
SELECT machine_name, event_time,
    CASE WHEN isnan(serial_production) THEN NULL ELSE serial_production END AS serial_production,
    CASE WHEN isnan(program_running) THEN NULL ELSE program_running END AS program_running,
    CASE WHEN isnan(warm_up) THEN NULL ELSE warm_up END AS warm_up,
    CASE WHEN isnan(program_tryout) THEN NULL ELSE program_tryout END AS program_tryout,
    CASE WHEN isnan(manual_mode) THEN NULL ELSE manual_mode END AS manual_mode,
    CASE WHEN isnan(powered_on) THEN NULL ELSE powered_on END AS powered_on,
    CASE WHEN isnan(setup) THEN NULL ELSE setup END AS setup,
    CASE WHEN isnan(quality_check) THEN NULL ELSE quality_check END AS quality_check,
    CASE WHEN isnan(scheduled_break) THEN NULL ELSE scheduled_break END AS scheduled_break,
    CASE WHEN isnan(cleaning) THEN NULL ELSE cleaning END AS cleaning,
    CASE WHEN isnan(service) THEN NULL ELSE service END AS service,
    CASE WHEN isnan(no_workpiece) THEN NULL ELSE no_workpiece END AS no_workpiece,
    CASE WHEN isnan(no_program) THEN NULL ELSE no_program END AS no_program,
    CASE WHEN isnan(no_tool) THEN NULL ELSE no_tool END AS no_tool,
    CASE WHEN isnan(no_drawing) THEN NULL ELSE no_drawing END AS no_drawing,
    CASE WHEN isnan(repair) THEN NULL ELSE repair END AS repair,
    CASE WHEN isnan(breakdown) THEN NULL ELSE breakdown END AS breakdown,
    CASE WHEN isnan(emergency_stop) THEN NULL ELSE emergency_stop END AS emergency_stop,
    CASE WHEN isnan(powered_off) THEN NULL ELSE powered_off END AS powered_off,
    CASE WHEN isnan(performance) THEN NULL ELSE performance END AS performance,
    CASE WHEN isnan(availability) THEN NULL ELSE availability END AS availability,
    CASE WHEN isnan(coolant_low) THEN NULL ELSE coolant_low END AS coolant_low,
    CASE WHEN isnan(operator_absent) THEN NULL ELSE operator_absent END AS operator_absent
FROM state_sheet
