-- Streaming milestones end equal to the batch pivot.
{measure_milestones}
