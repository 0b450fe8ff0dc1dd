"""DataFrame operators: rules, audit, quality, change data, star schema, reports."""
