-- The running summary ends equal to the batch statistics.
{=describe_stats}
