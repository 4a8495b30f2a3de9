-- Violations of the declared data tests on the raw tables.
SELECT 1 AS rule_id, 'payroll_lines' AS table_name, 'record_id is not null' AS rule,
       (SELECT count(*) FROM payroll_lines WHERE record_id IS NULL) AS violations
UNION ALL SELECT 2, 'vehicles', 'vehicle_id is unique',
       (SELECT count(*) FROM (SELECT vehicle_id FROM vehicles GROUP BY vehicle_id HAVING count(*) > 1))
UNION ALL SELECT 3, 'receivables', 'feed in (''paid'', ''unpaid'')',
       (SELECT count(*) FROM receivables WHERE feed NOT IN ('paid', 'unpaid'))
UNION ALL SELECT 4, 'ledger_balances', 'period month between 1 and 12',
       (SELECT count(*) FROM ledger_balances WHERE NOT (period % 100 BETWEEN 1 AND 12))
UNION ALL SELECT 5, 'incidents', 'occurred matches DD/MM/YYYY',
       (SELECT count(*) FROM incidents WHERE NOT regexp_matches(occurred, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'))
UNION ALL SELECT 6, 'work_order_lines', 'vehicle_id references vehicles.vehicle_id',
       (SELECT count(*) FROM work_order_lines w WHERE vehicle_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = w.vehicle_id))
UNION ALL SELECT 7, 'vehicle_status', 'fuel_level_pct between 0 and 100',
       (SELECT count(*) FROM vehicle_status WHERE NOT (fuel_level_pct BETWEEN 0 AND 100))
UNION ALL SELECT 8, 'receivables', '(feed, extract_date, transaction_number, sequence_number) is unique',
       (SELECT count(*) FROM (SELECT 1 FROM receivables GROUP BY feed, extract_date, transaction_number, sequence_number
                              HAVING count(*) > 1))
UNION ALL SELECT 9, 'delivery_log', 'event_id references outbox_events.submission_id',
       (SELECT count(*) FROM delivery_log d WHERE event_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM outbox_events o WHERE o.submission_id = d.event_id))
