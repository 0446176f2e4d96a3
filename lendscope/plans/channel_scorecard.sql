-- Lifetime channel scorecard with shares of registrations.
WITH ch AS (
    SELECT id AS user_id, created_at,
           CASE WHEN channel IS NULL OR trim(channel) = '' THEN 'none' ELSE lower(trim(channel)) END AS channel
    FROM user_account
), reg AS (
    SELECT channel, count(*) AS regesit,
           count(*) FILTER (WHERE user_id IN (SELECT user_id FROM user_identity)) AS is_auth
    FROM ch WHERE true GROUP BY 1
), ap AS (
    SELECT ch.channel, count(*) AS ap_num,
           count(*) FILTER (WHERE p.status IN (40, 50, 70, 80, 90, 100, 110, 120, 130)) AS ap_success,
           count(*) FILTER (WHERE p.is_human) AS human_check,
           count(*) FILTER (WHERE p.status = 90) AS badloan
    FROM application p JOIN ch ON ch.user_id = p.user_id WHERE true GROUP BY 1
), cur AS (
    SELECT * FROM bill_sub QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), st AS (
    SELECT ch.channel,
           count(*) FILTER (WHERE coalesce(c.stage_num, 1) = 1) AS stage_num1,
           count(*) FILTER (WHERE c.stage_num = 2) AS stage_num2,
           count(*) FILTER (WHERE c.stage_num = 3) AS stage_num3,
           count(*) FILTER (WHERE c.stage_num = 4) AS stage_num4
    FROM cur c JOIN ch ON ch.user_id = c.user_id WHERE c.finished_at <= c.due_at AND true GROUP BY 1
), v AS (
    SELECT reg.channel, reg.regesit, reg.is_auth, coalesce(ap.ap_num, 0) AS ap_num,
           coalesce(ap.ap_success, 0) AS ap_success, coalesce(ap.human_check, 0) AS human_check,
           coalesce(ap.ap_success, 0) - coalesce(ap.human_check, 0) AS computer_check,
           coalesce(ap.badloan, 0) AS badloan,
           coalesce(st.stage_num1, 0) AS stage_num1, coalesce(st.stage_num2, 0) AS stage_num2,
           coalesce(st.stage_num3, 0) AS stage_num3, coalesce(st.stage_num4, 0) AS stage_num4
    FROM reg LEFT JOIN ap USING (channel) LEFT JOIN st USING (channel)
)
SELECT channel, CAST(regesit AS BIGINT) AS regesit, CAST(is_auth AS BIGINT) AS is_auth, CAST(ap_num AS BIGINT) AS ap_num, CAST(ap_success AS BIGINT) AS ap_success, CAST(human_check AS BIGINT) AS human_check, CAST(computer_check AS BIGINT) AS computer_check, CAST(badloan AS BIGINT) AS badloan, CAST(stage_num1 AS BIGINT) AS stage_num1, CAST(stage_num2 AS BIGINT) AS stage_num2, CAST(stage_num3 AS BIGINT) AS stage_num3, CAST(stage_num4 AS BIGINT) AS stage_num4,
       CAST(((2 * 10000 * is_auth + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS is_auth_pct,
       CAST(((2 * 10000 * ap_num + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS ap_num_pct,
       CAST(((2 * 10000 * ap_success + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS ap_success_pct,
       CAST(((2 * 10000 * human_check + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS human_check_pct,
       CAST(((2 * 10000 * computer_check + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS computer_check_pct,
       CAST(((2 * 10000 * badloan + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS badloan_pct,
       CAST(((2 * 10000 * stage_num1 + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS stage_num1_pct,
       CAST(((2 * 10000 * stage_num2 + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS stage_num2_pct,
       CAST(((2 * 10000 * stage_num3 + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS stage_num3_pct,
       CAST(((2 * 10000 * stage_num4 + regesit) // (2 * regesit)) / 100.0 AS DOUBLE) AS stage_num4_pct
FROM v ORDER BY channel
