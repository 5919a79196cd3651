"""Table writers, partition replacement and catalog tables."""
