-- uses: install_billing_wide, single_bookings
WITH followed AS (
    SELECT date_trunc('week', plan_trial_ends)::DATE AS trial_end_week,
        if(plan_trial_days = floor(plan_trial_days), try_cast(plan_trial_days AS BIGINT), NULL)
            AS trial_days,
        (SELECT sum(inc_amount) FROM single_bookings
            WHERE user_id = parent_id AND inc_amount > 0
                AND dt BETWEEN plan_trial_ends::DATE + 1 AND plan_trial_ends::DATE + 30) AS paid
    FROM install_billing_wide
    WHERE plan_trial_ends::DATE + 1 >= (SELECT min(dt) FROM revenue_ledger)
        AND plan_trial_ends::DATE + 30 <= (SELECT max(dt) FROM revenue_ledger)
)
SELECT trial_end_week, trial_days, count(*) AS trials, count(paid) AS converted_trials,
    count(paid) / count(*) AS conversion_rate, coalesce(sum(paid), 0) AS revenue
FROM followed GROUP BY trial_end_week, trial_days
