WITH actions AS (SELECT * FROM corporate_actions)
SELECT * FROM ({{current_names}})
