"""Reports and jobs built from the operators, the versioned table sink, and reference SQL for tests."""
