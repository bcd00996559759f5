-- uses: findings
SELECT environment_id, name, severity, rule, if(length(text) > 20, text[:20] || '...', text) AS preview FROM findings
