-- Each analyst's display name; NULL when either part is NULL.
SELECT id, first_name || ' ' || last_name AS assignee_name FROM app_user
