SELECT table_name, field, row_number() OVER (ORDER BY unusable_pct DESC, field)::INTEGER AS position, unusable_pct,
    CASE WHEN field = 'session_level_source'
        THEN printf('Session-level source is available for %.1f%% of sessions; ', 100 - unusable_pct)
            || 'the rest use the user''s first-touch source.'
        ELSE printf('Treat %s breakdowns with caution: %.1f%% of %s rows', field, unusable_pct, table_name)
            || ' are unknown or obfuscated.'
    END AS note
FROM dq_field_completeness
WHERE field = 'session_level_source' OR unusable_pct >= 20
