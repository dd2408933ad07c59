"""DataFrame -> DataFrame operators over prompt logs."""
