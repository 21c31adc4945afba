"""Jobs that orchestrate operators, persist their results and report on them."""
