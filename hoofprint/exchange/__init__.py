"""Load a betting exchange's daily price files and match their records to runners by name."""
