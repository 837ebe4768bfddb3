"""Report operators: ``Tables -> DataFrame`` functions built from Spark expressions."""
