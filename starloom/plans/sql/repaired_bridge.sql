SELECT * FROM repaired_bridge
