"""Reports and whole-table rule audits over a ``Tables`` bundle."""
