"""Column expressions. All run in the JVM except the Arrow UDFs in ``json_walk`` and ``avro``."""
