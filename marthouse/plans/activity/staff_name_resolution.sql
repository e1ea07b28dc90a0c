-- Staff names written in chats and plans, matched to employees in lower case with single spaces.
WITH written AS (
    SELECT 'chat' AS source, author_name AS written_name, count(DISTINCT message_id) AS uses
    FROM chat_messages WHERE message_type <> 'client' AND author_name IS NOT NULL GROUP BY author_name
    UNION ALL
    SELECT 'plan', employee, count(*) FROM sales_plans
    WHERE plan_level = 'employee' AND employee IS NOT NULL GROUP BY employee
),
forms AS (
    SELECT DISTINCT employee_id, regexp_replace(trim(lower(name)), ' +', ' ', 'g') AS name FROM (
        SELECT employee_id, last_name || ' ' || first_name || ' ' || patronymic AS name FROM employees
        UNION ALL SELECT employee_id, last_name || ' ' || first_name FROM employees)
    WHERE name IS NOT NULL
)
SELECT w.source, w.written_name, w.uses, count(f.employee_id) AS matches,
       CASE WHEN count(f.employee_id) = 1 THEN min(f.employee_id) END AS employee_id
FROM written w LEFT JOIN forms f ON f.name = regexp_replace(trim(lower(w.written_name)), ' +', ' ', 'g')
GROUP BY w.source, w.written_name, w.uses
