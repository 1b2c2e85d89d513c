"""The racecards job: transforms five landed JSON sources into one nested document per day."""
