"""DataFrame -> DataFrame operators: envelope, decode, explode, fields, calendar, warehouse."""
