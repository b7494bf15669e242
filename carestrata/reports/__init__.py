"""Care team, operations and finance reports. No report exposes raw patient ids."""
