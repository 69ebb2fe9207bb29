WITH p AS (
  SELECT user_id, list_sort(list_distinct(list_filter([
    CASE WHEN preferred_channel IS NOT NULL AND preferred_channel NOT IN ('push', 'email', 'sms') THEN 'bad_preferred' END,
    CASE WHEN len(list_filter(disabled_channels, lambda x: x IS NULL OR x NOT IN ('push', 'email', 'sms'))) > 0
           OR len(list_distinct(disabled_channels)) < len(disabled_channels)
           OR len(list_filter(disabled_channels, lambda x: x IS NULL)) > 1 THEN 'bad_disabled' END,
    CASE WHEN len(list_filter(muted_kinds, lambda x: x IS NULL OR x NOT IN ('TRANSACTIONAL', 'SERVICE', 'MARKETING'))) > 0
           OR len(list_distinct(muted_kinds)) < len(muted_kinds) THEN 'bad_muted' END,
    CASE WHEN list_contains(list_transform(muted_kinds, lambda x: upper(trim(x, e' \t\n\r\f\x0B'))), 'TRANSACTIONAL') THEN 'mutes_transactional' END,
    CASE WHEN list_contains(list_transform(disabled_channels, lambda x: lower(trim(x, e' \t\n\r\f\x0B'))), 'push')
          AND list_contains(list_transform(disabled_channels, lambda x: lower(trim(x, e' \t\n\r\f\x0B'))), 'email')
          AND list_contains(list_transform(disabled_channels, lambda x: lower(trim(x, e' \t\n\r\f\x0B'))), 'sms') THEN 'all_disabled' END,
    CASE WHEN disabled_channels IS NULL OR muted_kinds IS NULL THEN 'null_list' END
  ], lambda x: x IS NOT NULL))) AS problems
  FROM preferences)
SELECT * FROM p WHERE len(problems) > 0
