-- uses: banded_watchlist
SELECT
    risk_rank, unitid,
    coalesce(left(instnm, 55), '(name missing)') AS instnm,
    coalesce(stabbr, '-') AS state,
    printf('%.3f', risk_score) AS risk_score,
    coalesce(printf('%+.0f%%', operating_margin * 100), '-') AS op_margin,
    coalesce(printf('%+.0f%%', revenue_3y_pct * 100), '-') AS rev_3y,
    coalesce(printf('%+.0f%%', enrollment_3y_pct * 100), '-') AS enroll_3y,
    coalesce(printf('%+.0f%%', tuition_dependence * 100), '-') AS tuition_dep,
    coalesce(
        if(signbit(endowment_per_student), '$-', '$')
            || format('{:,}k', round_even(abs(endowment_per_student / 1000), 0)::BIGINT),
        '-'
    ) AS endow_per_stu,
    if(actual_closed_by_2024, 'YES', 'no') AS actually_closed
FROM banded_watchlist
WHERE risk_rank <= 50
