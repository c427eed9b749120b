SELECT token_id, transcript_id, token_pos, speaker_id, utt_no FROM ({segmented}) s
