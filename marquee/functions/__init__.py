"""Column expressions: strict dates and UTC buckets, exact rounding, JSON checks and title normalisation."""
