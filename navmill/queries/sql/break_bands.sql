SELECT * FROM (VALUES
    ('x10', 8e0, 12e0), ('x100', 80e0, 120e0), ('/10', 0.08e0, 0.125e0), ('/100', 0.008e0, 0.0125e0)
) bands(break_type, low, high)
