"""Built-in column expressions that define the shared terms of the analyses (driver,
licensed, car, two-wheeler, alcohol-related, speeding, damage level, placeholders)."""
