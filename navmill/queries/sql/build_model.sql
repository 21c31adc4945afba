SELECT (SELECT count(*) FROM scheme_master) AS schemes,
    (SELECT count(*) FROM scheme_master WHERE is_active) AS active_schemes,
    (SELECT count(*) FROM duplicate_keys WHERE table_name = 'scheme_master')
        AS duplicate_scheme_codes,
    *
FROM referential_integrity
