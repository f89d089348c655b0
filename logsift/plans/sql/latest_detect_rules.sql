-- uses: _records
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rule_name ORDER BY updated_at DESC, rule_id DESC) AS rn FROM detect_rules)
SELECT rule_name, rule_id, pattern, enabled, updated_at FROM r WHERE rn = 1
