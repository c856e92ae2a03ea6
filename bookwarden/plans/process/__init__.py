"""Process mining on the claim handling and policy capture event logs."""
