"""What every job needs around its plan: a session, shared storage, size checks and reports."""
