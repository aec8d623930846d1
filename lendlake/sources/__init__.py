"""Read tables and feeds with their declared schemas, and publish table changes atomically."""
